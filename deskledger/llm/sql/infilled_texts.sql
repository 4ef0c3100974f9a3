with drawn as (
    select doc_id, coalesce(text, '') as whole,
           regexp_extract_all(whole, '[^\n]*\n|[^\n]+') as lines, len(lines) as n,
           [
               ('0x' || substr(sha256('7:' || doc_id), place, 8))::bigint
               for place in [1, 9, 17, 25]
           ] as draws,
           list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) as cuts
    from documents
),
parted as (
    select doc_id, n, whole,
           case
               when whole = '' or regexp_matches(whole, '<[PSM]>') then 'plain'
               when draws[4] % 100 < 50 then 'spm'
               else 'psm'
           end as form,
           coalesce(array_to_string(lines[1 : cuts[1]], ''), '') as head,
           coalesce(array_to_string(lines[cuts[1] + 1 : cuts[2]], ''), '') as middle,
           coalesce(array_to_string(lines[cuts[2] + 1 : n], ''), '') as tail
    from drawn
)
select doc_id, n, form,
       if(form = 'plain', null, length(head)) as prefix_chars,
       if(form = 'plain', null, length(middle)) as middle_chars,
       sha256(case form
           when 'psm' then '<P>' || head || '<S>' || tail || '<M>' || middle
           when 'spm' then '<S>' || tail || '<P>' || head || '<M>' || middle
           else whole
       end) as output_sha256,
       sha256(whole) as restored_sha256
from parted

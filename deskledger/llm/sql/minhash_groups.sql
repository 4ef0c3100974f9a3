with recursive worded as (
    select doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) as words
    from documents
),
placed as (
    select doc_id, len(words) as n_words, unnest(words) as word,
           generate_subscripts(words, 1) as place
    from worded
),
shingles as materialized (
    select distinct doc_id, string_agg(word, ' ') over next_four as shingle
    from placed
    window next_four as (partition by doc_id order by place rows between current row and 3 following)
    qualify place <= greatest(n_words - 3, 1)
),
sizes as materialized (select doc_id, count(*) as n_shingles from shingles group by doc_id),
links as materialized (
    select one, other
    from (
        select a.doc_id as one, b.doc_id as other, count(*) as common
        from shingles a
        join shingles b using (shingle)
        group by all
    )
    join sizes a on a.doc_id = one
    join sizes b on b.doc_id = other
    where 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reached as (
    select doc_id, doc_id as found from documents
    union
    select doc_id, other from reached join links on one = found
)
select doc_id, coalesce(n_shingles, 0) as n_shingles, component_id, doc_id = component_id as kept
from (select doc_id, min(found) as component_id from reached group by doc_id)
left join sizes using (doc_id)

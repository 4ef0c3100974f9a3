with pieces as (
    select coalesce(lang, 'und') as lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )) as piece
    from documents
),
starts as (
    select lang, words, unnest(range(1, len(words) + 1)) as start
    from (select lang, regexp_extract_all(piece, '[^\x20\x09]+') as words from pieces)
),
totals as (select lang, count(*) as n from starts group by lang),
frequent as (
    select lang, array_to_string(words[start : start + width - 1], ' ') as phrase, width,
           count(*) as a
    from (select *, unnest(range(1, least(5, len(words) - start + 1) + 1)) as width from starts)
    group by all
    having a >= 100
),
cuts as (
    select *, string_split(phrase, ' ') as words, unnest(range(1, width)) as cut
    from frequent shorter
    where not exists (
        select 1
        from frequent longer
        where longer.lang = shorter.lang and longer.width > shorter.width and longer.a >= shorter.a
          and contains(' ' || longer.phrase || ' ', ' ' || shorter.phrase || ' ')
    )
),
scored as (
    select c.lang, c.phrase, c.a, head.a as l, tail.a as r, n,
           (1000 * c.a::hugeint * n // (head.a::hugeint * tail.a))::bigint as score
    from cuts c
    join totals using (lang)
    join frequent head on head.lang = c.lang and head.phrase = array_to_string(words[:cut], ' ')
    join frequent tail on tail.lang = c.lang and tail.phrase = array_to_string(words[cut + 1:], ' ')
    qualify row_number() over (partition by c.lang, c.phrase order by score, cut) = 1
)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
       phrase, a, l, r, n, score
from scored
qualify rank <= 2000

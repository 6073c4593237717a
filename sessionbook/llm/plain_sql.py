"""DuckDB SQL reference implementations of the deterministic queries, used as test oracles.

The statements favour clarity over performance, and assume one row per id.
"""

from sessionbook.llm.quality import STOP_WORDS, spellings
from sessionbook.llm.term_counts import TERM_PATTERN
from sessionbook.llm.words import WORD_PATTERN

_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"

ARCHIVED_PAGES = """
with payloads as (
    select page_id, url, coalesce(html, '') as payload from pages
), grouped as (
    select *, min(page_id) over (partition by payload) as least_id from payloads
)
select page_id,
    strlen(payload) as payload_bytes,
    sha256(payload) as payload_digest,
    if(payload_bytes >= 100 and page_id is distinct from least_id, 'revisit', 'response')
        as record_type,
    if(record_type = 'revisit', least_id, null) as refers_to,
    url
from grouped
"""

NEAR_DUPLICATE_GROUPS = f"""
with recursive lowered as (
    select doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
), split as (
    select doc_id, {_WORDS_SQL} as words from lowered
), sets as (
    select doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ')
        for i in range(1, if(len(words) = 0, 1, greatest(len(words) - 3, 2)))
    ]) as shingles
    from split
), members as (
    select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets
), links as materialized (
    select a.doc_id as source, b.doc_id as target
    from members a join members b using (shingle)
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable (doc_id, other_id) as (
    select doc_id, doc_id from sets
    union
    select doc_id, target from reachable join links on other_id = source
)
select doc_id, len(shingles) as n_shingles, component_id, doc_id = component_id as kept
from sets
join (select doc_id, min(other_id) as component_id from reachable group by doc_id) using (doc_id)
"""

QUALITY_VERDICTS = rf"""
with split as (
    select doc_id, coalesce(text, '') as whole, {_WORDS_SQL} as words,
        [line for line in string_split(whole, chr(10)) if regexp_matches(line, '{WORD_PATTERN}')]
            as lines
    from documents
), windows as (
    select doc_id, unnest(range(1, len(words) - 6)) as start,
        unnest([array_to_string(words[i : i + 7], ' ') for i in range(1, len(words) - 6)]) as run
    from split
), repeats as (
    select doc_id, count(distinct place) as n_repeat_words
    from (from windows qualify count(*) over (partition by doc_id, run) > 1),
        unnest(range(start, start + 8)) as covered (place)
    group by doc_id
), counts as (
    select doc_id,
        len(words) as n_words,
        coalesce(length(array_to_string(words, '')), 0) as word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols,
        len(lines) - len(list_distinct(lines)) as n_dup_lines,
        coalesce(n_repeat_words, 0) as n_repeat_words,
        len([word for word in words if regexp_matches(word, '\pL')]) as n_letter_words,
        len([word for word in words if word in {tuple(spellings(STOP_WORDS))}]) as n_stop_words,
        len(regexp_extract_all(whole, '\p{{Lu}}')) as n_capitals,
        len(lines) as n_lines,
        len([line for line in lines if regexp_matches(line, '^[ \t]*[-*•‣◦]')]) as n_bullets,
        len([line for line in lines if regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) as n_ellipses
    from split left join repeats using (doc_id)
), verdicts as (
    select *, concat_ws(',',
        if(n_words < 20, 'too_short', null),
        if(100 * n_repeat_words > 30 * n_words, 'repetitive', null),
        if(word_chars not between 3 * n_words and 12 * n_words, 'word_length', null),
        if(10 * n_symbols > n_words, 'symbols', null),
        if(100 * n_letter_words < 70 * n_words, 'letterless_words', null),
        if(2 * n_capitals > word_chars, 'capitals', null),
        if(n_words >= 50 and 100 * n_stop_words < 6 * n_words, 'stop_words', null),
        if(2 * n_dup_lines > n_lines, 'duplicate_lines', null),
        if(100 * n_bullets > 90 * n_lines, 'bullet_lines', null),
        if(100 * n_ellipses > 30 * n_lines, 'ellipsis_lines', null)
    ) as failed_rules
    from counts
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed,
    failed_rules = '' as kept,
    failed_rules
from verdicts
"""

WORDS_LEFT_AFTER_PASSAGE_REMOVAL = f"""
with split as (
    select doc_id, {_WORDS_SQL} as words from documents
), places as (
    select doc_id, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place
    from split
), windows as (
    select doc_id, place, string_agg(word, ' ') over (
        partition by doc_id order by place rows between current row and 49 following
    ) as run
    from places
    qualify place + 50 <= n_words
), removed as (
    select distinct doc_id, covered.place
    from (from windows qualify doc_id > min(doc_id) over (partition by run)) copies,
        unnest(range(copies.place, copies.place + 50)) as covered (place)
), kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as text
    from places anti join removed using (doc_id, place)
    group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(text, '')) as kept_sha256
from split left join kept using (doc_id)
"""

SOURCE_DIVERGENCES = f"""
with texts as (
    select doc_id, coalesce(lang, '') as lang, coalesce(source, '') as source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
), terms as materialized (
    select doc_id, lang, source, unnest(regexp_extract_all(text, '{TERM_PATTERN}')) as term
    from texts
), kept as (
    select lang, term, count(*)::hugeint as in_lang
    from terms group by all having count(distinct doc_id) >= 3
), groups as (
    select distinct lang, source from texts
), shares as materialized (
    select lang, source, term, coalesce(seen, 0)::hugeint as times,
        1 + 1000000000 * (times + 1) // sum(coalesce(seen, 0) + 1) over per_group as p,
        1 + 1000000000 * (in_lang + 1) // sum(in_lang + 1) over per_group as q
    from groups
    join kept using (lang)
    left join (select lang, source, term, count(*) as seen from terms group by all)
        using (lang, source, term)
    window per_group as (partition by lang, source)
), sums as (
    select lang, a.source, b.source as item, sum((a.p - b.p) * (a.p - b.p) // b.p) as value
    from shares a join shares b using (lang, term)
    group by all
), items as (
    select lang, source, 'pair' as part, item, coalesce(value, 0) as value
    from groups
    join (select lang, source as item from groups) using (lang)
    left join sums using (lang, source, item)
    where source != item
    union all
    select lang, source, 'term', term, (p - q) * (p - q) // q from shares where times > 0 and p > q
)
select lang, source, part, item, value::bigint as value,
    row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from items
qualify part = 'pair' or rank <= 200
"""


def _assign_centroids_sql(centroids: str) -> str:
    return f"""(
    select vec_id, label, place, part, entry,
        list_sum([(part[i] - centre[i]) * (part[i] - centre[i]) for i in range(1, len(part) + 1)])
            as distance
    from parts join {centroids} using (place)
    qualify row_number() over (partition by vec_id, place order by distance, entry) = 1
)"""


def _update_centroids_sql(centroids: str) -> str:
    return f"""(
    select place, entry, coalesce(mean, centre) as centre
    from {centroids} left join (
        select place, entry, list(component order by i) as mean
        from (
            select place, entry, i, floor(sum(part[i]) / count(*))::bigint as component
            from {_assign_centroids_sql(centroids)}, unnest(range(1, len(part) + 1)) as numbers (i)
            group by all
        )
        group by all
    ) using (place, entry)
)"""


PRODUCT_CODES = f"""
with vectors as (
    select vec_id, label, [floor(256 * x::double)::bigint for x in embedding] as vector,
        len(embedding) // 16 as width
    from embeddings
    where len(embedding) = len([x for x in embedding if isfinite(x)])
), parts as materialized (
    select vec_id, label, place, vector[place * width + 1 : (place + 1) * width] as part
    from vectors, range(16) as places (place)
), first_entries as materialized (
    select place, part as centre,
        row_number() over (partition by place order by vec_id) - 1 as entry
    from parts
    qualify entry < 64
), second_entries as materialized {_update_centroids_sql("first_entries")},
final_entries as materialized {_update_centroids_sql("second_entries")},
codes as (
    select vec_id, label, string_agg(printf('%02x', entry), '' order by place) as code,
        sum(distance)::bigint as error
    from {_assign_centroids_sql("final_entries")}
    group by all
)
select vec_id, code, error, (sum(error) over (partition by label))::bigint as label_error,
    (select sha256(string_agg(array_to_string(centre, ','), ',' order by place, entry))
     from final_entries) as codebooks_sha256
from codes
"""

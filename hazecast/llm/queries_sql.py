"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

CHAT_DIGESTS_SQL = r"""
with turns as (
    select conv_id, turn, coalesce(role, '') as role, coalesce(text, '') as text from conversations
), parts as (
    select *, if(role = 'assistant', text, '') as loss,
           len(regexp_extract_all(role || ' ' || text, '\\|</?turn>|<text>')) as escapes
    from turns
)
select conv_id, count(*) as n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' order by turn nulls last, role, text)) as turns_sha256,
       sum(length(loss))::bigint as loss_chars,
       sha256(string_agg(loss, '' order by turn nulls last, role, text)) as loss_sha256,
       sum(length('<turn>' || role || '<text>' || text || '</turn>') + 1 + escapes)::bigint as formatted_chars,
       true as unbroken
from parts group by conv_id
"""

BENCHMARK_OVERLAP_SQL = r"""
with texts as materialized (
    select row_number() over () as row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (select false as is_item, doc_id as id, text from documents
          union all select true, item_id, text from benchmark)
), words as (
    select row, is_item, id, len(words) as n, generate_subscripts(words, 1) as place, unnest(words) as word from texts
), ahead as materialized (
    select *, list(word) over (partition by row order by place rows between current row and 9 following) as next
    from words
), windows as (
    select distinct id as item_id, next as words, len(next) as size
    from ahead where is_item and len(next) = least(n, 10)
), occurrences as (
    select row, item_id, unnest(range(place, place + windows.size)) as hit
    from ahead, (select distinct size from windows) as sizes, windows
    where not is_item and windows.size = sizes.size and windows.words = next[1:sizes.size]
), found as (
    select row, count(distinct hit) as n_hit, count(distinct item_id) as n_items,
           string_agg(distinct item_id::varchar, ',' order by item_id::varchar) as items
    from occurrences group by row
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
       sha256(coalesce(items, '')) as items_sha256, n_hit is not null as contaminated
from texts left join found using (row) where not is_item
"""

URL_RULE_MATCHES_SQL = """
with rules(verdict, host, path) as (
    values ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts as (
    select row_number() over () as row, page_id,
           translate(regexp_extract(url, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(url, '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, parts.host, parts.path, rules.host || rules.path as rule, verdict
from parts join rules
  on (parts.host = rules.host or ends_with(parts.host, '.' || rules.host)) and starts_with(parts.path, rules.path)
qualify row_number() over (partition by row order by length(rule) desc) = 1
"""

EMBEDDING_GROUPS_SQL = """
with recursive vectors as materialized (
    select row_number() over () as row, vec_id, label, embedding::double[] as v from embeddings
), usable as materialized (
    select * from vectors
    where len(list_filter(v, lambda x: isfinite(x))) = len(v) and len(list_filter(v, lambda x: x != 0)) > 0
), links as materialized (
    select a.row, b.row as other from usable a join usable b on a.label = b.label and len(a.v) = len(b.v)
    where a.row != b.row and list_cosine_similarity(a.v, if(len(a.v) = len(b.v), b.v, a.v)) >= 0.98
), reach(row, reached) as (
    select row, vec_id from vectors
    union select links.other, reached from reach join links using (row)
), groups as (
    select row, min(reached) as component_id from reach group by row
)
select vec_id, (select count(*) from links where links.row = vectors.row) as n_links, component_id,
       coalesce(vec_id = component_id, false) as kept
from vectors join groups using (row)
"""

COMMON_LINE_REMOVAL_SQL = r"""
with texts as materialized (
    select row_number() over () as row, doc_id, dense_rank() over (order by doc_id, coalesce(text, '')) as document,
           string_split(coalesce(text, ''), chr(10)) as lines
    from documents
), lines as materialized (
    select *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
    from (select row, doc_id, document, generate_subscripts(lines, 1) as place, unnest(lines) as line from texts)
), common as (
    select key, true as dropped from lines where key != '' group by key having count(distinct document) >= 10
)
select doc_id, count(*) as n_lines, count(dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place) filter (dropped is null), '')) as kept_sha256
from lines left join common using (key) group by row, doc_id
"""

BEST_COLLOCATIONS_SQL = r"""
with pieces as (
    select lang, regexp_extract_all(piece, '[^\x20\x09]+') as words
    from (select coalesce(lang, 'und') as lang, unnest(regexp_split_to_array(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) as piece
          from documents)
), windows as materialized (
    select lang, unnest(list_transform(range(1, len(words) + 1), lambda place: words[place:place + 3])) as words
    from pieces
), counts as materialized (
    select lang, words[1:size] as words, count(*) as f from windows, range(1, 5) as sizes(size)
    where size <= len(windows.words) group by all having f >= 30
), subsumed as (
    select inside.lang, inside.words from counts as host, range(1, 4) as starts(start), range(2, 4) as sizes(size),
           counts as inside
    where size < len(host.words) and inside.lang = host.lang and inside.words = host.words[start:start + size - 1]
      and 100 * host.f >= 80 * inside.f
), cuts as (
    select whole.lang, array_to_string(whole.words, ' ') as phrase, whole.f as a, head.f as l, tail.f as r,
           (2000000 * whole.f::hugeint // (head.f + tail.f))::bigint as score
    from (from counts anti join subsumed using (lang, words)) as whole, range(1, 4) as places(k),
         counts as head, counts as tail
    where k < len(whole.words) and head.lang = whole.lang and head.words = whole.words[1:k]
      and tail.lang = whole.lang and tail.words = whole.words[k + 1:]
    qualify row_number() over (partition by whole.lang, whole.words order by score, k) = 1
)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
       phrase, a, l, r, n, score
from cuts join (select lang, count(*) as n from windows group by lang) using (lang) qualify rank <= 2000
"""

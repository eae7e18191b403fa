"""DuckDB reference SQL that gives the tests expected results for the corpus queries expressible in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    with docs as (select doc_id, {_WORDS} as words from documents),
    items as (select item_id::varchar as item_id, {_WORDS} as words from benchmark),
    item_starts as (select *, unnest(range(1, greatest(len(words) - 11, 2))) as first from items where len(words) > 0),
    windows as (select distinct item_id, words[first : first + 12] as terms from item_starts),
    tokens as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as first from docs),
    runs as (
        select *, list(word) over (partition by doc_id order by first rows between current row and 12 following) as run
        from tokens),
    hits as (
        select doc_id, item_id, unnest(range(first, first + len(terms))) as place
        from runs join windows on word = terms[1] and run[1 : len(terms)] = terms)
    select doc_id, any_value(len(words)) as n_words, count(distinct place) as n_hit, count(distinct item_id) as n_items,
        sha256(coalesce(string_agg(distinct item_id, ',' order by item_id), '')) as items_sha256,
        n_hit > 0 and 20 * n_hit >= n_words as contaminated
    from docs left join hits using (doc_id) group by doc_id"""

-- What each filter removes from every source, step by step, in every order.
WITH d AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t FROM documents),
w AS (SELECT *, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY t) AS first FROM d),
l AS (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id),
m AS (SELECT part, coalesce(quality, 0) = 1 AS good, coalesce(toxic, 0) = 1 AS bad, {
        'A': len(words) < 50,
        'B': 100 * len(list_distinct(words)) < 65 * len(words),
        'C': 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 5 * length(t),
        'D': regexp_matches(t, '[#$%&*|]'),
        'E': coalesce(doc_id > first, false)} AS f FROM w LEFT JOIN l USING (doc_id)),
g AS (SELECT part, good, bad, concat(CASE WHEN f.A THEN 'A' ELSE '' END, CASE WHEN f.B THEN 'B' ELSE '' END,
        CASE WHEN f.C THEN 'C' ELSE '' END, CASE WHEN f.D THEN 'D' ELSE '' END, CASE WHEN f.E THEN 'E' ELSE '' END) AS fails,
        count(*) AS n FROM m GROUP BY ALL),
c AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
o AS (SELECT a.x || b.x || c1.x || d1.x || e.x AS filter_order FROM c a, c b, c c1, c d1, c e
      WHERE len(list_distinct([a.x, b.x, c1.x, d1.x, e.x])) = 5),
s AS (SELECT filter_order, step, filter_order[step] AS x, filter_order[1:step - 1] AS before
      FROM o, (SELECT unnest([1, 2, 3, 4, 5]) AS step)),
r AS (SELECT part, filter_order, step, x,
        regexp_matches(fails, '[' || before || '_]') AS gone, contains(fails, x) AS failing, fails, good, bad, n FROM g, s),
k AS (SELECT part, filter_order, step, x,
        sum(CASE WHEN NOT gone AND NOT failing THEN n ELSE 0 END)::BIGINT AS kept,
        sum(CASE WHEN NOT gone AND failing THEN n ELSE 0 END)::BIGINT AS removed,
        sum(CASE WHEN gone AND failing THEN n ELSE 0 END)::BIGINT AS redundant,
        sum(CASE WHEN fails = x THEN n ELSE 0 END)::BIGINT AS unique_fails,
        sum(CASE WHEN NOT gone AND failing AND good THEN n ELSE 0 END)::BIGINT AS good_lost,
        sum(CASE WHEN NOT gone AND failing AND bad THEN n ELSE 0 END)::BIGINT AS toxic_lost FROM r GROUP BY ALL)
SELECT part, filter_order, step::INTEGER AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, x)::BIGINT AS shapley
FROM k

WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT 0 AS pass, 0::DOUBLE AS level
    UNION ALL
    SELECT pass + 1, (
        SELECT (sum(source_size) - coalesce(sum(3 * source_size) FILTER (level * weight > 3 * source_size), 0))
            / sum(weight) FILTER (level * weight <= 3 * source_size)
        FROM sources
    )
    FROM levels WHERE pass <= (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source

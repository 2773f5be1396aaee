WITH
tb AS (
    -- titles, lenient reading, one row per distinct data row
    SELECT DISTINCT
        CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
        CASE WHEN titleType IN ('', '\N') THEN NULL ELSE titleType END AS titleType,
        CASE WHEN primaryTitle IN ('', '\N') THEN NULL ELSE primaryTitle END AS primaryTitle,
        CASE WHEN originalTitle IN ('', '\N') THEN NULL ELSE originalTitle END AS originalTitle,
        CASE WHEN regexp_full_match(isAdult, '-?[0-9]{1,9}') THEN CAST(isAdult AS INTEGER) END AS isAdult,
        CASE WHEN regexp_full_match(startYear, '-?[0-9]{1,9}') THEN CAST(startYear AS INTEGER) END AS startYear,
        CASE WHEN regexp_full_match(endYear, '-?[0-9]{1,9}') THEN CAST(endYear AS INTEGER) END AS endYear,
        CASE WHEN regexp_full_match(runtimeMinutes, '-?[0-9]{1,9}') THEN CAST(runtimeMinutes AS INTEGER) END AS runtimeMinutes,
        CASE WHEN genres IN ('', '\N') THEN NULL ELSE list_filter(string_split(genres, ','), lambda x: x <> '') END AS genres
    FROM title_basics
    WHERE tconst <> 'tconst'
)
SELECT titleType, count(*) AS titles,
       CAST(sum(CAST(runtimeMinutes AS BIGINT)) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 1.0) AS mean,
       median(CAST(runtimeMinutes AS BIGINT)) / 1.0 AS median,
       sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(CAST(runtimeMinutes AS BIGINT) AS HUGEINT) * CAST(runtimeMinutes AS BIGINT)) - CAST(sum(CAST(runtimeMinutes AS BIGINT)) AS HUGEINT) * sum(CAST(runtimeMinutes AS BIGINT)) AS DOUBLE)
            / (CAST(count(*) AS DOUBLE) * CAST(count(*) AS DOUBLE) * 1.0 * 1.0)) AS stddev_pop,
       CASE WHEN count(*) > 1 THEN
       sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(CAST(runtimeMinutes AS BIGINT) AS HUGEINT) * CAST(runtimeMinutes AS BIGINT)) - CAST(sum(CAST(runtimeMinutes AS BIGINT)) AS HUGEINT) * sum(CAST(runtimeMinutes AS BIGINT)) AS DOUBLE)
            / (CAST(count(*) AS DOUBLE) * CAST(count(*) - 1 AS DOUBLE) * 1.0 * 1.0)) END AS stddev_samp
FROM tb
WHERE runtimeMinutes IS NOT NULL AND titleType IS NOT NULL
GROUP BY titleType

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
),
growth AS (
    SELECT genre,
           count(*) FILTER (WHERE startYear BETWEEN 1990 AND 2000) AS "before",
           count(*) FILTER (WHERE startYear BETWEEN 2010 AND 2020) AS "after",
           count(*) FILTER (WHERE startYear BETWEEN 2010 AND 2020)
             - count(*) FILTER (WHERE startYear BETWEEN 1990 AND 2000) AS growth
    FROM (
        SELECT DISTINCT tconst, startYear, unnest(genres) AS genre
        FROM tb
        WHERE titleType IN ('movie', 'tvSeries') AND len(genres) > 0
          AND (startYear BETWEEN 1990 AND 2000 OR startYear BETWEEN 2010 AND 2020)
    )
    GROUP BY genre
)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, genre) AS INTEGER) AS rank, genre, growth
FROM growth
QUALIFY rank <= 5

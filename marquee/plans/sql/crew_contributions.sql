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
tc AS (
    -- crew, lenient reading
    SELECT DISTINCT
        CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
        CASE WHEN directors IN ('', '\N') THEN NULL ELSE list_filter(string_split(directors, ','), lambda x: x <> '') END AS directors,
        CASE WHEN writers IN ('', '\N') THEN NULL ELSE list_filter(string_split(writers, ','), lambda x: x <> '') END AS writers
    FROM title_crew
    WHERE tconst <> 'tconst'
),
window_titles AS (
    SELECT DISTINCT tconst FROM tb
    WHERE startYear BETWEEN 1995 AND 2000 OR startYear BETWEEN 2005 AND 2010 OR startYear BETWEEN 2015 AND 2020
),
members AS (
    SELECT DISTINCT tconst, nconst
    FROM (
        SELECT c.tconst,
               unnest(list_concat(coalesce(c.directors, []::VARCHAR[]), coalesce(c.writers, []::VARCHAR[]))) AS nconst
        FROM tc c
        JOIN window_titles w ON w.tconst = c.tconst
    )
),
contributions AS (
    SELECT nconst, count(*) AS contributions FROM members GROUP BY nconst
)
SELECT nconst, contributions FROM contributions

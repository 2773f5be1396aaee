WITH
tc AS (
    -- crew, lenient reading
    SELECT DISTINCT
        CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
        CASE WHEN directors IN ('', '\N') THEN NULL ELSE list_filter(string_split(directors, ','), lambda x: x <> '') END AS directors,
        CASE WHEN writers IN ('', '\N') THEN NULL ELSE list_filter(string_split(writers, ','), lambda x: x <> '') END AS writers
    FROM title_crew
    WHERE tconst <> 'tconst'
),
nb AS (
    -- people, lenient reading
    SELECT DISTINCT
        CASE WHEN nconst IN ('', '\N') THEN NULL ELSE nconst END AS nconst,
        CASE WHEN primaryName IN ('', '\N') THEN NULL ELSE primaryName END AS primaryName,
        CASE WHEN regexp_full_match(birthYear, '-?[0-9]{1,9}') THEN CAST(birthYear AS INTEGER) END AS birthYear,
        CASE WHEN regexp_full_match(deathYear, '-?[0-9]{1,9}') THEN CAST(deathYear AS INTEGER) END AS deathYear,
        CASE WHEN primaryProfession IN ('', '\N') THEN NULL ELSE list_filter(string_split(primaryProfession, ','), lambda x: x <> '') END AS primaryProfession,
        CASE WHEN knownForTitles IN ('', '\N') THEN NULL ELSE list_filter(string_split(knownForTitles, ','), lambda x: x <> '') END AS knownForTitles
    FROM name_basics
    WHERE nconst <> 'nconst'
),
named AS (
    SELECT DISTINCT nconst, primaryName AS name FROM nb WHERE primaryName IS NOT NULL
)
SELECT c.nconst, n.name, c.credits
FROM (
    SELECT nconst, count(*) AS credits
    FROM (SELECT unnest(directors) AS nconst FROM tc WHERE directors IS NOT NULL)
    GROUP BY nconst
) c
JOIN named n ON n.nconst = c.nconst

WITH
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
)
SELECT * FROM nb

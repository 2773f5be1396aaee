SELECT DISTINCT
    CASE WHEN nconst IN ('', '\N') THEN NULL ELSE nconst END AS nconst,
    CASE WHEN primaryName IN ('', '\N') THEN NULL ELSE primaryName END AS primaryName,
    CASE WHEN birthYear IN ('', '\N') THEN NULL ELSE CAST(birthYear AS INTEGER) END AS birthYear,
    CASE WHEN deathYear IN ('', '\N') THEN NULL ELSE CAST(deathYear AS INTEGER) END AS deathYear,
    CASE WHEN primaryProfession IN ('', '\N') THEN NULL ELSE list_filter(string_split(primaryProfession, ','), lambda x: x <> '') END AS primaryProfession,
    CASE WHEN knownForTitles IN ('', '\N') THEN NULL ELSE list_filter(string_split(knownForTitles, ','), lambda x: x <> '') END AS knownForTitles
FROM name_basics
WHERE nconst <> 'nconst'
  AND nconst IS NOT NULL
  AND primaryName IS NOT NULL
  AND birthYear IS NOT NULL
  AND deathYear IS NOT NULL
  AND primaryProfession IS NOT NULL
  AND knownForTitles IS NOT NULL
  AND nconst NOT IN ('', '\N')
  AND (birthYear IN ('', '\N') OR regexp_full_match(birthYear, '-?[0-9]{1,9}'))
  AND (deathYear IN ('', '\N') OR regexp_full_match(deathYear, '-?[0-9]{1,9}'))

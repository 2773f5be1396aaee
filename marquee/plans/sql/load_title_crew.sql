SELECT DISTINCT
    CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
    CASE WHEN directors IN ('', '\N') THEN NULL ELSE list_filter(string_split(directors, ','), lambda x: x <> '') END AS directors,
    CASE WHEN writers IN ('', '\N') THEN NULL ELSE list_filter(string_split(writers, ','), lambda x: x <> '') END AS writers
FROM title_crew
WHERE tconst <> 'tconst'
  AND tconst IS NOT NULL
  AND directors IS NOT NULL
  AND writers IS NOT NULL
  AND tconst NOT IN ('', '\N')

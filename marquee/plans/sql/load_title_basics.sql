SELECT DISTINCT
    CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
    CASE WHEN titleType IN ('', '\N') THEN NULL ELSE titleType END AS titleType,
    CASE WHEN primaryTitle IN ('', '\N') THEN NULL ELSE primaryTitle END AS primaryTitle,
    CASE WHEN originalTitle IN ('', '\N') THEN NULL ELSE originalTitle END AS originalTitle,
    CASE WHEN isAdult IN ('', '\N') THEN NULL ELSE CAST(isAdult AS INTEGER) END AS isAdult,
    CASE WHEN startYear IN ('', '\N') THEN NULL ELSE CAST(startYear AS INTEGER) END AS startYear,
    CASE WHEN endYear IN ('', '\N') THEN NULL ELSE CAST(endYear AS INTEGER) END AS endYear,
    CASE WHEN runtimeMinutes IN ('', '\N') THEN NULL ELSE CAST(runtimeMinutes AS INTEGER) END AS runtimeMinutes,
    CASE WHEN genres IN ('', '\N') THEN NULL ELSE list_filter(string_split(genres, ','), lambda x: x <> '') END AS genres
FROM title_basics
WHERE tconst <> 'tconst'
  AND tconst IS NOT NULL
  AND titleType IS NOT NULL
  AND primaryTitle IS NOT NULL
  AND originalTitle IS NOT NULL
  AND isAdult IS NOT NULL
  AND startYear IS NOT NULL
  AND endYear IS NOT NULL
  AND runtimeMinutes IS NOT NULL
  AND genres IS NOT NULL
  AND tconst NOT IN ('', '\N')
  AND isAdult NOT IN ('', '\N')
  AND (isAdult IN ('', '\N') OR regexp_full_match(isAdult, '-?[0-9]{1,9}'))
  AND (startYear IN ('', '\N') OR regexp_full_match(startYear, '-?[0-9]{1,9}'))
  AND (endYear IN ('', '\N') OR regexp_full_match(endYear, '-?[0-9]{1,9}'))
  AND (runtimeMinutes IN ('', '\N') OR regexp_full_match(runtimeMinutes, '-?[0-9]{1,9}'))

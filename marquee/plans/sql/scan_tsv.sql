SELECT CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
       CASE WHEN titleType IN ('', '\N') THEN NULL ELSE titleType END AS titleType,
       CASE WHEN primaryTitle IN ('', '\N') THEN NULL ELSE primaryTitle END AS primaryTitle,
       CASE WHEN originalTitle IN ('', '\N') THEN NULL ELSE originalTitle END AS originalTitle,
       CASE WHEN isAdult IN ('', '\N') THEN NULL ELSE isAdult END AS isAdult,
       CASE WHEN startYear IN ('', '\N') THEN NULL ELSE startYear END AS startYear,
       CASE WHEN endYear IN ('', '\N') THEN NULL ELSE endYear END AS endYear,
       CASE WHEN runtimeMinutes IN ('', '\N') THEN NULL ELSE runtimeMinutes END AS runtimeMinutes,
       CASE WHEN genres IN ('', '\N') THEN NULL ELSE genres END AS genres
FROM title_basics
WHERE NOT (coalesce(tconst = 'tconst', false) AND coalesce(titleType = 'titleType', false) AND coalesce(primaryTitle = 'primaryTitle', false) AND coalesce(originalTitle = 'originalTitle', false) AND coalesce(isAdult = 'isAdult', false) AND coalesce(startYear = 'startYear', false) AND coalesce(endYear = 'endYear', false) AND coalesce(runtimeMinutes = 'runtimeMinutes', false) AND coalesce(genres = 'genres', false))

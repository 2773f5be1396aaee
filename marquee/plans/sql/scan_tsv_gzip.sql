SELECT CASE WHEN nconst IN ('', '\N') THEN NULL ELSE nconst END AS nconst,
       CASE WHEN primaryName IN ('', '\N') THEN NULL ELSE primaryName END AS primaryName,
       CASE WHEN birthYear IN ('', '\N') THEN NULL ELSE birthYear END AS birthYear,
       CASE WHEN deathYear IN ('', '\N') THEN NULL ELSE deathYear END AS deathYear,
       CASE WHEN primaryProfession IN ('', '\N') THEN NULL ELSE primaryProfession END AS primaryProfession,
       CASE WHEN knownForTitles IN ('', '\N') THEN NULL ELSE knownForTitles END AS knownForTitles
FROM name_basics
WHERE NOT (coalesce(nconst = 'nconst', false) AND coalesce(primaryName = 'primaryName', false) AND coalesce(birthYear = 'birthYear', false) AND coalesce(deathYear = 'deathYear', false) AND coalesce(primaryProfession = 'primaryProfession', false) AND coalesce(knownForTitles = 'knownForTitles', false))

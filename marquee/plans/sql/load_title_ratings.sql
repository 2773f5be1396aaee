SELECT DISTINCT
    CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
    CAST(averageRating AS DECIMAL(3, 1)) AS averageRating,
    CASE WHEN numVotes IN ('', '\N') THEN NULL ELSE CAST(numVotes AS INTEGER) END AS numVotes
FROM title_ratings
WHERE tconst <> 'tconst'
  AND tconst IS NOT NULL
  AND averageRating IS NOT NULL
  AND numVotes IS NOT NULL
  AND tconst NOT IN ('', '\N')
  AND averageRating NOT IN ('', '\N')
  AND numVotes NOT IN ('', '\N')
  AND (numVotes IN ('', '\N') OR regexp_full_match(numVotes, '-?[0-9]{1,9}'))
  AND (averageRating IN ('', '\N') OR regexp_full_match(averageRating, '[0-9]{1,2}([.][0-9])?'))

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
entries AS (
    SELECT tconst,
           unnest(list_concat(coalesce(directors, []::VARCHAR[]), coalesce(writers, []::VARCHAR[]))) AS nconst,
           generate_subscripts(list_concat(coalesce(directors, []::VARCHAR[]), coalesce(writers, []::VARCHAR[])), 1) AS pos
    FROM tc
),
firsts AS (
    SELECT tconst, nconst, min(pos) AS first_pos FROM entries GROUP BY tconst, nconst
)
SELECT t.tconst, coalesce(m.members, []::VARCHAR[]) AS members
FROM (SELECT DISTINCT tconst FROM tc) t
LEFT JOIN (SELECT tconst, list(nconst ORDER BY first_pos) AS members FROM firsts GROUP BY tconst) m
  ON m.tconst = t.tconst

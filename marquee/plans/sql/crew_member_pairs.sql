WITH
tc AS (
    -- crew, lenient reading
    SELECT DISTINCT
        CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
        CASE WHEN directors IN ('', '\N') THEN NULL ELSE list_filter(string_split(directors, ','), lambda x: x <> '') END AS directors,
        CASE WHEN writers IN ('', '\N') THEN NULL ELSE list_filter(string_split(writers, ','), lambda x: x <> '') END AS writers
    FROM title_crew
    WHERE tconst <> 'tconst'
)
SELECT DISTINCT tconst, nconst
FROM (
    SELECT tconst, unnest(list_concat(coalesce(directors, []::VARCHAR[]), coalesce(writers, []::VARCHAR[]))) AS nconst
    FROM tc
)

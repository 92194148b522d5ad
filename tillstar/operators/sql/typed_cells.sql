-- From `cells`, defines `typed`: each number and date cell typed on its own, by place `n`.
trimmed AS (
    SELECT n, regexp_replace(COLUMNS('id$|_(age|quantity|reviews|price|weight|rating|date)$'),
                             '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    FROM cells),
numbers AS (
    SELECT n, CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE (n)),
            '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')
        THEN COLUMNS(* EXCLUDE (n)) ELSE '0' END
    FROM trimmed),
typed AS MATERIALIZED (
    SELECT * FROM (
        SELECT n,
            CASE WHEN regexp_full_match(COLUMNS('id$'), '[+-]?([0-9]+|NaN)')
                THEN coalesce(try_cast(COLUMNS('id$') AS BIGINT), 0)
                ELSE coalesce(try_cast(trunc(rtrim(COLUMNS('id$'), 'dDfF')::DOUBLE) AS BIGINT),
                    if(COLUMNS('id$') LIKE '-%', -9223372036854775807 - 1, 9223372036854775807))
            END,
            CASE WHEN regexp_full_match(COLUMNS('age$|quantity|reviews'), '[+-]?([0-9]+|NaN)')
                THEN coalesce(try_cast(COLUMNS('age$|quantity|reviews') AS INT), 0)
                ELSE least(greatest(trunc(rtrim(COLUMNS('age$|quantity|reviews'), 'dDfF')::DOUBLE),
                                    -2147483648), 2147483647)::INT
            END,
            rtrim(COLUMNS('.*(price|weight|rating)'), 'dDfF')::DOUBLE AS "unrounded_\0",
            try_cast(round(try_cast(rtrim(sale_total_price, 'dDfF') AS DECIMAL(38, 20)), 2)
                     AS DECIMAL(12, 2)) AS sale_total_price,
            try_cast(round(try_cast(rtrim(product_price, 'dDfF') AS DECIMAL(38, 20)), 2)
                     AS DECIMAL(10, 2)) AS product_price,
            try_cast(round(try_cast(rtrim(product_weight, 'dDfF') AS DECIMAL(38, 20)), 2)
                     AS DECIMAL(5, 2)) AS product_weight,
            try_cast(round(try_cast(rtrim(product_rating, 'dDfF') AS DECIMAL(38, 20)), 1)
                     AS DECIMAL(3, 1)) AS product_rating
        FROM numbers)
    JOIN (
        SELECT n, list_transform(
            list_filter([try_cast(string_split(regexp_extract(COLUMNS('date$'),
                             '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), '/') AS INT[])],
                lambda p: p[1] BETWEEN 1 AND 12 AND p[2] BETWEEN 1 AND 31 AND p[3] >= 1),
            lambda p: make_date(p[3], p[1], least(p[2], day(last_day(make_date(p[3], p[1], 1)))))
        )[1]
        FROM trimmed) USING (n))

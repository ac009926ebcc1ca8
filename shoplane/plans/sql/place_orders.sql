-- Checkouts placed in bulk: validation, catalog pricing, fee, totals and new order ids.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route = 'POST /api/place-order'
), b AS (
    SELECT request_id, request_ts,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), f AS (
    SELECT request_id, request_ts, j,
           CASE WHEN json_type(j, '$.deliveryInfo') = 'OBJECT' THEN json_extract(j, '$.deliveryInfo') END AS di,
           CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_extract(j, '$.items[*]') END AS items,
           json_type(j, '$.paymentMethod') AS t_pm, json_extract_string(j, '$.paymentMethod') AS pm,
           json_type(j, '$.deliveryFee') AS t_fee, json_extract_string(j, '$.deliveryFee') AS fee_s,
           json_extract_string(j, '$.return_Url') AS return_url_base
    FROM b
), lines AS (
    SELECT request_id, CAST(i - 1 AS INTEGER) AS line_no, x,
           CASE WHEN (json_type(x, '$.productId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(x, '$.productId') AS DOUBLE) = floor(TRY_CAST(json_extract_string(x, '$.productId') AS DOUBLE)) AND TRY_CAST(TRY_CAST(json_extract_string(x, '$.productId') AS DOUBLE) AS BIGINT) IS NOT NULL) AND TRY_CAST(TRY_CAST(json_extract_string(x, '$.productId') AS DOUBLE) AS BIGINT) > 0 THEN TRY_CAST(TRY_CAST(json_extract_string(x, '$.productId') AS DOUBLE) AS BIGINT) END AS pid,
           CASE WHEN (json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE)) AND TRY_CAST(TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE) AS BIGINT) IS NOT NULL) AND TRY_CAST(TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE) AS BIGINT) > 0 THEN TRY_CAST(TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE) AS BIGINT) WHEN json_type(x, '$.quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$.quantity'), '[0-9]+') AND TRY_CAST(json_extract_string(x, '$.quantity') AS INTEGER) > 0 THEN TRY_CAST(json_extract_string(x, '$.quantity') AS INTEGER) END AS qty
    FROM (SELECT request_id, unnest(items) AS x, unnest(generate_series(1, len(items))) AS i FROM f WHERE items IS NOT NULL)
), priced AS (
    SELECT l.*, p.ProductId AS known, p.ProductName, p.ProductDescription, CAST(coalesce(p.Price, 0) AS DECIMAL(12,2)) AS price
    FROM lines l LEFT JOIN product p ON p.ProductId = l.pid
), per AS (
    SELECT request_id, bool_or(pid IS NULL OR qty IS NULL) AS bad_line, count(DISTINCT pid) < count(*) AS repeated,
           bool_or(known IS NULL) AS unknown, CAST(count(*) AS INTEGER) AS line_count,
           CAST(sum(price * qty) AS DECIMAL(22,2)) AS subtotal
    FROM priced GROUP BY request_id
), checked AS (
    SELECT f.*, per.line_count, per.subtotal,
           CASE
             WHEN j IS NULL THEN 'malformed_body'
             WHEN di IS NULL OR items IS NULL OR len(items) = 0 OR t_pm IS DISTINCT FROM 'VARCHAR' OR pm = '' THEN 'missing_order_info'
             WHEN NOT ((json_type(di, '$.firstName') IS NOT NULL AND json_type(di, '$.firstName') <> 'NULL' AND json_extract_string(di, '$.firstName') <> '') AND (json_type(di, '$.lastName') IS NOT NULL AND json_type(di, '$.lastName') <> 'NULL' AND json_extract_string(di, '$.lastName') <> '') AND (json_type(di, '$.email') IS NOT NULL AND json_type(di, '$.email') <> 'NULL' AND json_extract_string(di, '$.email') <> '') AND (json_type(di, '$.streetAddress') IS NOT NULL AND json_type(di, '$.streetAddress') <> 'NULL' AND json_extract_string(di, '$.streetAddress') <> '') AND (json_type(di, '$.phone') IS NOT NULL AND json_type(di, '$.phone') <> 'NULL' AND json_extract_string(di, '$.phone') <> '')) THEN 'missing_delivery_info'
             WHEN per.bad_line THEN 'invalid_item'
             WHEN pm NOT IN ('cod', 'payfast') THEN 'unsupported_payment_method'
             WHEN t_fee IS NOT NULL AND t_fee <> 'NULL' AND NOT (t_fee IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (t_fee = 'VARCHAR' AND regexp_extract(fee_s, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))', 1) <> '')) THEN 'invalid_fee'
             WHEN per.repeated THEN 'repeated_product'
             WHEN per.unknown THEN 'unknown_product'
           END AS reason,
           CAST(round(CASE WHEN t_fee IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(fee_s AS DECIMAL(38,10))
                           WHEN t_fee = 'VARCHAR' AND regexp_extract(fee_s, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))', 1) <> '' THEN TRY_CAST(regexp_extract(fee_s, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))', 1) AS DECIMAL(38,10))
                           ELSE 0 END, 2) AS DECIMAL(22,2)) AS fee
    FROM f LEFT JOIN per ON per.request_id = f.request_id
), placed AS (
    SELECT c.*, CASE WHEN reason IS NULL THEN (SELECT coalesce(max(OrderId), 0) FROM shop_order)
                     + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS new_id
    FROM checked c
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason,
       CAST(new_id AS BIGINT) AS OrderId,
       CASE WHEN reason IS NULL THEN 'ORD-' || (epoch_us(request_ts) // 1000) END AS OrderNumber,
       CASE WHEN reason IS NULL AND (json_type(di, '$.userID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(di, '$.userID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(di, '$.userID') AS DOUBLE)) AND TRY_CAST(TRY_CAST(json_extract_string(di, '$.userID') AS DOUBLE) AS BIGINT) IS NOT NULL) THEN TRY_CAST(TRY_CAST(json_extract_string(di, '$.userID') AS DOUBLE) AS BIGINT) END AS UserID,
       CASE WHEN reason IS NULL AND (json_type(di, '$.selectedAddressId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(di, '$.selectedAddressId') AS DOUBLE) = floor(TRY_CAST(json_extract_string(di, '$.selectedAddressId') AS DOUBLE)) AND TRY_CAST(TRY_CAST(json_extract_string(di, '$.selectedAddressId') AS DOUBLE) AS BIGINT) IS NOT NULL) THEN TRY_CAST(TRY_CAST(json_extract_string(di, '$.selectedAddressId') AS DOUBLE) AS BIGINT) END AS ShippingAddrID,
       CASE WHEN reason IS NULL THEN line_count END AS line_count,
       CASE WHEN reason IS NULL THEN subtotal END AS subtotal,
       CASE WHEN reason IS NULL THEN fee END AS deliveryFee,
       CASE WHEN reason IS NULL THEN CAST(subtotal + fee AS DECIMAL(22,2)) END AS TotalAmount
FROM placed

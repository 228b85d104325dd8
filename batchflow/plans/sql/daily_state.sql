-- A product's state per date: its row for (dt, id); greatest price, then stock, then smallest title.
state AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dt, id ORDER BY price DESC NULLS LAST, stock DESC NULLS LAST,
                                     title ASC NULLS FIRST) AS state_rank
        FROM warehouse_products WHERE id IS NOT NULL)
    WHERE state_rank = 1
),
current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC) AS current_rank FROM state)
    WHERE current_rank = 1
)

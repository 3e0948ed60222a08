SELECT
    concat_ws(
        ',',
        if(grouping(channel) = 0, 'channel', NULL),
        if(grouping(cat1) = 0, 'cat1', NULL),
        if(grouping(vendor_name) = 0, 'vendor_name', NULL),
        if(grouping(item_visibility) = 0, 'item_visibility', NULL)
    ) AS grouped_by,
    channel, cat1, vendor_name, item_visibility,
    count(*) AS n_lines,
    count(DISTINCT bill_to) AS customers,
    sum(sales)::BIGINT AS gross_sales,
    sum(to_floor)::BIGINT AS opp_to_floor,
    sum(to_target)::BIGINT AS opp_to_target
FROM reported
WHERE category = 'Basement'
GROUP BY CUBE (channel, cat1, vendor_name, item_visibility)
HAVING count(*) > 0

SELECT mne, count(*) AS client_cnt, avg(attrition_rate) AS attrition_rate,
    avg(card_attrition_rate) AS card_attrition_rate, avg(new_products) AS new_products,
    avg(products_held) AS products_held, avg(multi_product_rate) AS multi_product_rate,
    avg(engagement_score) AS engagement_score, avg(engaged_rate) AS engaged_rate, avg(avg_balance) AS avg_balance,
    avg(annual_profit) AS annual_profit, avg(loss_making_rate) AS loss_making_rate, DATE '2026-03-31' AS run_date
FROM $assignment_business_values
WHERE mne IN (SELECT mne FROM campaign_catalog)
GROUP BY mne

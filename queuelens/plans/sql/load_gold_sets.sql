SELECT ticket_id, if(count(DISTINCT gold_label) = 1, any_value(gold_label), NULL) AS gold_label,
       count(*) AS gold_rows, bool_or(gold_set = 'dev') AS in_dev, bool_or(gold_set = 'test') AS in_test
FROM gold
GROUP BY ticket_id

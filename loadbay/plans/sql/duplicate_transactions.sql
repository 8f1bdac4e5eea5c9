SELECT *, (adminfee::DECIMAL(28, 2) * (copies - 1))::DECIMAL(28, 2) AS excess_fee
FROM (SELECT * EXCLUDE (extract_t), count(*) AS copies FROM member_trans GROUP BY ALL)
WHERE copies > 1

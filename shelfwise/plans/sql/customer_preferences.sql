-- uses: _churn_features
SELECT s.customer_id, COALESCE(c.channel, 'Web') AS primary_channel, COALESCE(p.payment_method, 'Credit Card') AS primary_payment
FROM stats s LEFT JOIN ch_pick c USING (customer_id) LEFT JOIN pay_pick p USING (customer_id)

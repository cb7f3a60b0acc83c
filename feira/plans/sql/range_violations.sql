SELECT (SELECT count_if(price <= 0) FROM s_items) AS non_positive_prices,
       (SELECT count_if(payment_value < 0) FROM s_payments) AS negative_payments,
       (SELECT count_if(review_score < 1 OR review_score > 5) FROM s_reviews) AS scores_out_of_range

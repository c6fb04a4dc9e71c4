SELECT * EXCLUDE (n_transactions, revenue_7d) FROM daily_revenue

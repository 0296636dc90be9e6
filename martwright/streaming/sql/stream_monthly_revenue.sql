SELECT month, orders, revenue FROM revenue_by_month

WITH months AS (
    SELECT region, anio, mes, anio * 12 + mes AS month_no, CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
    FROM ${star_rows}
    GROUP BY ALL
)
SELECT this.region, this.anio, this.mes, this.amount,
       month_ago.amount AS prior_month_amount,
       year_ago.amount AS prior_year_amount,
       CASE WHEN month_ago.amount > 0 THEN this.amount / month_ago.amount END AS month_ratio,
       CASE WHEN year_ago.amount > 0 THEN this.amount / year_ago.amount END AS year_ratio
FROM months AS this
LEFT JOIN months AS month_ago ON month_ago.region = this.region AND month_ago.month_no = this.month_no - 1
LEFT JOIN months AS year_ago ON year_ago.region = this.region AND year_ago.month_no = this.month_no - 12

SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_id,
    day AS date,
    isodow(day)::INTEGER AS iso_dow,
    weekofyear(day)::INTEGER AS week_of_year,
    month(day)::INTEGER AS month,
    quarter(day)::INTEGER AS quarter,
    year(day)::INTEGER AS year,
    strftime(day, '%Y-%m') AS month_year,
    (isodow(day) >= 6)::INTEGER AS is_weekend
FROM (SELECT min_date + unnest(range(max_date - min_date + 1))::INTEGER AS day FROM ${date_bounds})

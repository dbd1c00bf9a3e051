SELECT *, 100 * product(yearly_ratio) OVER (PARTITION BY state_abbr ORDER BY year) AS chained_index
FROM (SELECT state_abbr, this.year, count(*) AS county_count,
             geomean(this.housing_price_index / previous.housing_price_index) AS yearly_ratio
      FROM hpi_growth this
      JOIN load_dim_county USING (county_fips)
      JOIN hpi_growth previous ON previous.county_fips = this.county_fips AND previous.year = this.year - 1
      GROUP BY ALL)

select (row_number() over (order by planted desc, city))::int as position,
       city, planted, recovered, error
from recovery_error_by_city
where estimator = 'parametric'
qualify position <= 12

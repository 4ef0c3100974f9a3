select * exclude (estimator) from units_sized_by_estimator where estimator = 'parametric'

-- Whether the column roadway_type is a class that crashes are matched to.
roadway_type IN ('street', 'highway', 'ramp', 'alley', 'driveway')

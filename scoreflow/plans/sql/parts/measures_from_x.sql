x[1] AS fixed_acidity, x[2] AS volatile_acidity, x[3] AS citric_acid, x[4] AS residual_sugar,
x[5] AS chlorides, x[6] AS free_sulfur_dioxide, x[7] AS total_sulfur_dioxide, x[8] AS density,
x[9] AS ph, x[10] AS sulphates, x[11] AS alcohol

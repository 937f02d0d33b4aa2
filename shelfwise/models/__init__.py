"""Machine learning models. Training and scoring both run on Spark."""

# MLlib requires an iteration limit. With this value, solvers stop only on convergence tolerance.
UNBOUNDED_MAX_ITER = 2**31 - 1

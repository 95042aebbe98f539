import os

# Starting Spark forks this process, after which a multi-threaded OpenBLAS can hang in a matrix factorisation.
os.environ["OPENBLAS_NUM_THREADS"] = "1"

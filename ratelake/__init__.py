"""Ratings analytics and collaborative filtering on Spark.

The package turns a table of (user, item, rating) rows plus optional item
metadata into profiles, bias and matrix-factorisation models, evaluations and
top-N recommendations.  Every job is a function from DataFrames (or a data
folder) to a DataFrame, so Catalyst plans the whole pipeline.

Layout:

* ``sources``    - table readers, upload parsing and the dataset/model store
* ``functions``  - column expressions shared by the jobs (hashes, buckets, scores)
* ``operators``  - DataFrame-to-DataFrame building blocks
* ``models``     - bias ALS, bias SGD and SVD trainers and the model container
* ``plans``      - end-to-end jobs that read a data folder and return a DataFrame
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

"""orbitrec: distance-based recommendations from implicit feedback on Spark.

Users and items live in one Euclidean space. Training pulls each user toward
the items they used and pushes hard negatives away (collaborative metric
learning with rank-weighted hinge loss and AdaGrad); evaluation ranks every
catalogue item exactly. Every stage is a DataFrame operator:

* ``orbitrec.sources``    readers and writers (tables, raw text, snapshots, models)
* ``orbitrec.functions``  column expressions (keyed randomness, vector maths)
* ``orbitrec.operators``  table-to-table operators (prepare, factors, training, ranking)
* ``orbitrec.plans``      whole jobs over a folder of input tables
* ``orbitrec.streaming``  continuous ingestion and running support counts
"""

__version__ = "0.1.0"

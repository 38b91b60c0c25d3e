"""perivox: label segmented 3-D tissue from point embeddings, on Spark.

Given axis-aligned boxes, the objects wanted in each box, embedding points
sampled on those objects and the objects' smallest geometry pieces
("chunks"), the library

* selects the points and chunks inside every box (all boxes in one plan),
* assigns each point to the nearest chunk of its own object (exact),
* scores every embedding with a linear softmax classifier,
* pools the class posteriors of nearby points per chunk and labels it,
* rolls chunks up the object hierarchy and builds review tables.

Everything is a DataFrame operator; see ``perivox.plans`` for whole jobs.
"""

__version__ = "0.1.0"

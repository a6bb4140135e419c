"""quarry: batch analytics jobs on Spark DataFrames.

Workloads: word frequencies over text; station statistics over daily weather
observations; link graphs, PageRank and sparse matrix-vector products over
crawled wiki pages; and random-forest classification of labelled 3-D image
patches. Every operator is a function from DataFrames to DataFrames, so that
Catalyst plans the whole job; ``quarry.plans`` wires them into complete jobs.
"""

from quarry.session import build_session, checkpoint_root, fresh_dir

__all__ = ["build_session", "checkpoint_root", "fresh_dir"]

"""An n-gram language model with interpolated modified Kneser-Ney smoothing, with training and scoring on Spark.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). No n-grams are pruned.
"""

from dockside.llm.kneser_ney.counting import train_model
from dockside.llm.kneser_ney.model import NgramModel
from dockside.llm.kneser_ney.scoring import score_texts

__all__ = ["NgramModel", "score_texts", "train_model"]

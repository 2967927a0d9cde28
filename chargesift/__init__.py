"""Clean, score and investigate card transactions on Spark."""

from chargesift.operators.cleaning import clean
from chargesift.operators.scoring import score
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.session import build_session

__all__ = ["STANDARD_RULES", "RuleSet", "build_session", "clean", "score"]

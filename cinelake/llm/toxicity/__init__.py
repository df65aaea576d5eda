"""Toxicity scoring with one Kneser-Ney language model per class."""

"""Detect licence names and notices using a positional index keyed on their rarest words."""

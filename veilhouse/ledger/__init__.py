"""Tracking of runs, steps and completions, as transformations over a full run log and as a persistent ledger."""

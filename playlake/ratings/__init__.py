"""Opponent-adjusted team ratings, computed by iterative algorithms on the matchup graph.

The number of teams and games grows with the data, so every iteration runs as a Spark join and
aggregation.
"""

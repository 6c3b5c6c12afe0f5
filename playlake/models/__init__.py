"""Models trained on plays with Spark MLlib. Each play is counted once.

When inputs are discrete, plays are pre-aggregated by input values, so the size of the training
table does not depend on the number of plays.
"""

# Models are trained on earlier seasons and evaluated on this one.
HELD_OUT_SEASON = 2025

"""E. coli water-quality assessment on Spark.

Decides whether assessment units meet E. coli standards by two methods: the
share of samples above a limit (individual sample, IS) and rolling 30-day
geometric means (GM).  Everything is a composable DataFrame transform built
from Spark's own functions; limits, seasons and minimum counts live in
`attainment.rules.Rules`.
"""

from attainment.rules import Rules

__all__ = ["Rules"]

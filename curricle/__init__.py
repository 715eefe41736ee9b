"""curricle: a Spark warehouse for versioned academic-planning API responses.

Landed JSON responses (plans, disciplines, faculties, evaluation tools) are
validated, staged with change capture, flattened into slowly changing core
tables and dimensions, and summarised into marts and KPIs -- all as lazy
DataFrame plans that Catalyst optimises and Spark runs in parallel.
"""

__version__ = "0.1.0"

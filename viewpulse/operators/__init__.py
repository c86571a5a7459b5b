"""``DataFrame -> DataFrame`` operators. None of them runs a Spark action.

Column names default to ``domain_code`` (the entity key), ``event_date`` and
``count_views``; every operator takes them as keyword arguments.
"""

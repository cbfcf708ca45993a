"""Rule-based scoring: lookups, base table, features, rules and two adjustment layers.

The published output has over a hundred columns, but downstream stages need only a third of them.
Stages therefore exchange *compact* rows, which encode the triggered rules as a bitmask. *Detail*
columns, such as parsed fields, signatures and flags, are derived once, in the final step.

Every Column operation is a JVM call, so large expressions are built once per process by cached
functions.
"""

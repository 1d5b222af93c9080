"""Generic DataFrame operators with no retail-specific logic.

All are designed for skewed data, where one hot key or duplicated row may make up much of a table:
no group is ever collected into a single task, and every broadcast is bounded in size.
"""

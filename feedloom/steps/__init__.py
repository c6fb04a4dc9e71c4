"""Individual pipeline steps that run standalone on full tables.

Each step applies one rule to real deliveries and shows the raw value and its source location alongside
the result. Use them to debug an unexpected row, or to check a rule's effect before changing it.
"""

"""DataFrame-to-DataFrame operators of the lakehouse and its reports.

Operators take frames and column names, never paths, so they compose into
one Catalyst plan and work on batch and (where noted) streaming input.
"""

"""Movie catalog analyses, implemented as DataFrame transformations.

By convention, a `raw` argument is an uncleaned export, and a `movies` argument is the output of a cleaning
recipe in `reelscope.plans.recipes`.
"""

"""Planning and evaluation of A/B tests, for any number of segments at once.

Arm 'A' is the control and 'B' is the treatment. All tests are two-sided. Results that are undefined
because of too few observations or zero variance are null.
"""

"""Models trained on curated events.

Predictive models hold out the last 14 days and train only on earlier data. They return actual
outcomes alongside predictions where the output schema allows.
"""

"""Tables maintained by streaming queries. Rows may arrive out of order, and late data is never dropped.

Exports resend and correct months of history, so no watermark could bound a state store. State is
kept in the stored tables instead, and each micro-batch is merged into them in a single commit.
"""

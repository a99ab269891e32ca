"""``DataFrame -> DataFrame`` analyses.

A parameter named ``raw`` takes uncleaned interactions. One named ``features`` takes the output of
:func:`tillscope.operators.cleaning.prepare`, or the stored feature table.

Most operators only build a plan. Those that need an intermediate result twice checkpoint it, and so
start their work when they are called.
"""

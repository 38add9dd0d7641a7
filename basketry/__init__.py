"""basketry: a Spark-native retail warehouse for point-of-sale and coupon data.

Raw feeds land as text (bronze), are cleaned and typed (silver), and are modelled as a
validated star schema (gold) from which revenue, campaign, customer and data-quality
reports are computed. Every step is a DataFrame transformation, so Catalyst plans it
and the work spreads over the cluster.
"""

__version__ = "0.1.0"

"""Weakly supervised phenotyping of health records on Apache Spark.

An *anchor* is a code or drug that strongly indicates a *phenotype* (a clinical condition). Patients with
an anchor are labelled positive, the anchors are masked, and a linear model is trained to predict the
phenotype from the remaining features.
"""

__version__ = "0.1.0"

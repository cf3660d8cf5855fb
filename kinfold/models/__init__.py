"""Silver and gold models, implemented as DataFrame transformations.

`kinfold.plans.catalog` defines each model's inputs and storage location.
"""

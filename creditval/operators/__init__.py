"""Back-test operators: ranking, discrimination, calibration, stability, LGD, EAD, quality, fits."""

"""Statistical models of crash frequency, injury risk, contributing factors and traffic volume."""

(latitude != 0 OR longitude != 0) AND abs(latitude) <= 85 AND abs(longitude) <= 180

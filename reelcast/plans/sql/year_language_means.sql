SELECT * FROM peer_means

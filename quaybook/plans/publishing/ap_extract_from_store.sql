FROM ${ap_master_extract}

SELECT post_id, embedding[1] AS embedding_0, embedding[2] AS embedding_1, embedding[3] AS embedding_2, embedding[4] AS embedding_3, embedding[5] AS embedding_4, embedding[6] AS embedding_5, embedding[7] AS embedding_6, embedding[8] AS embedding_7, embedding[9] AS embedding_8, embedding[10] AS embedding_9, embedding[11] AS embedding_10, embedding[12] AS embedding_11, embedding[13] AS embedding_12, embedding[14] AS embedding_13, embedding[15] AS embedding_14, embedding[16] AS embedding_15, embedding[17] AS embedding_16, embedding[18] AS embedding_17, embedding[19] AS embedding_18, embedding[20] AS embedding_19, embedding[21] AS embedding_20, embedding[22] AS embedding_21, embedding[23] AS embedding_22, embedding[24] AS embedding_23, embedding[25] AS embedding_24, embedding[26] AS embedding_25, embedding[27] AS embedding_26, embedding[28] AS embedding_27, embedding[29] AS embedding_28, embedding[30] AS embedding_29, embedding[31] AS embedding_30, embedding[32] AS embedding_31, embedding[33] AS embedding_32, embedding[34] AS embedding_33, embedding[35] AS embedding_34, embedding[36] AS embedding_35, embedding[37] AS embedding_36, embedding[38] AS embedding_37, embedding[39] AS embedding_38, embedding[40] AS embedding_39, embedding[41] AS embedding_40, embedding[42] AS embedding_41, embedding[43] AS embedding_42, embedding[44] AS embedding_43, embedding[45] AS embedding_44, embedding[46] AS embedding_45, embedding[47] AS embedding_46, embedding[48] AS embedding_47 FROM post_vectors
